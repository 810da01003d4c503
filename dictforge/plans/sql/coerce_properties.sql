-- Customer money as text and the credit-hold flag as 1/0 and Y/N.
SELECT CustomerID AS customer_id, CreditLimit::VARCHAR AS credit_limit_text,
  StandardDiscountPercentage::VARCHAR AS discount_text, IsOnCreditHold::INTEGER AS credit_hold_int,
  CASE WHEN IsOnCreditHold THEN 'Y' WHEN NOT IsOnCreditHold THEN 'N' END AS credit_hold_yn
FROM trade_customers
