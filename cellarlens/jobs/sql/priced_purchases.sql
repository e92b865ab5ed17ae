-- Purchase lines with a positive unit cost, all columns.
SELECT * FROM purchases WHERE PurchasePrice > 0
