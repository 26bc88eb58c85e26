SELECT * FROM shipments WHERE dt >= DATE '2024-05-01'
