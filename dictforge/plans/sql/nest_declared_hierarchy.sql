-- Product categories with their subcategories, each with its products.
WITH p AS (
  SELECT ProductSubcategoryID AS parent, list({'product_id': ProductID, 'name': Name, 'product_number': ProductNumber,
    'list_price': ListPrice} ORDER BY ProductID) AS children FROM products GROUP BY ALL),
s AS (
  SELECT ProductCategoryID AS parent, list({'product_subcategory_id': ProductSubcategoryID, 'name': Name,
    'products': coalesce(p.children, [])} ORDER BY ProductSubcategoryID) AS children
  FROM product_subcategories LEFT JOIN p ON p.parent = ProductSubcategoryID GROUP BY ALL)
SELECT ProductCategoryID AS product_category_id, Name AS name, coalesce(s.children, []) AS subcategories
FROM product_categories LEFT JOIN s ON s.parent = ProductCategoryID
