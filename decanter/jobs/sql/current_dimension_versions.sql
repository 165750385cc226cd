SELECT * FROM store_dim WHERE is_active
