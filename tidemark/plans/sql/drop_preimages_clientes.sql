-- The customer feed without update pre-images (NULL change types dropped too).
SELECT * FROM clientes_feed WHERE _change_type <> 'update_preimage'
