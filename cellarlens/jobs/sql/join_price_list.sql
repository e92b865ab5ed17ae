-- Purchase lines with their brand's list price and volume; unlisted brands drop out.
SELECT p.VendorNumber, p.VendorName, p.Brand, p.Description, p.PurchasePrice, p.Quantity, p.Dollars,
       pp.Price AS ActualPrice, pp.Volume
FROM purchases p
JOIN purchase_prices pp ON p.Brand = pp.Brand
