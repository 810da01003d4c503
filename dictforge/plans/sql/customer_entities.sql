-- Customers with category and delivery city names.
SELECT c.CustomerCategoryID::VARCHAR AS partition_key, c.CustomerID::VARCHAR AS row_key, c.CustomerID AS customer_id,
  c.CustomerName AS customer_name, k.CustomerCategoryName AS customer_category_name,
  c.BillToCustomerID AS bill_to_customer_id, c.BuyingGroupID AS buying_group_id,
  c.PrimaryContactPersonID AS primary_contact_person_id, c.DeliveryCityID AS delivery_city_id,
  t.CityName AS delivery_city_name, c.PostalCityID AS postal_city_id, c.CreditLimit::VARCHAR AS credit_limit,
  c.AccountOpenedDate AS account_opened_date, c.StandardDiscountPercentage::VARCHAR AS standard_discount_percentage,
  c.IsOnCreditHold AS is_on_credit_hold, c.PaymentDays AS payment_days, c.PhoneNumber AS phone_number,
  c.WebsiteURL AS website_url, c.ValidFrom AS valid_from
FROM trade_customers c
JOIN customer_categories k ON k.CustomerCategoryID = c.CustomerCategoryID
JOIN cities t ON t.CityID = c.DeliveryCityID
