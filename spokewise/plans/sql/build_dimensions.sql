WITH /*fact*/, /*wcounts*/
SELECT table_name, row_count FROM wcounts
WHERE table_name IN ('time_dim', 'customer_dim', 'product_dim', 'store_dim')
