-- Customer categories as entities of one partition.
SELECT 'category' AS partition_key, CustomerCategoryID::VARCHAR AS row_key,
  CustomerCategoryID AS customer_category_id, CustomerCategoryName AS customer_category_name
FROM customer_categories
