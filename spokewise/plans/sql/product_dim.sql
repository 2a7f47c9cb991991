SELECT p.product_id, p.product_name, b.brand_name, c.category_name,
       p.model_year, p.list_price
FROM production_products p
JOIN production_brands b ON p.brand_id = b.brand_id
JOIN production_categories c ON p.category_id = c.category_id
