-- The numeric columns of the price list, in schema order.
SELECT Brand, Price, Classification, PurchasePrice, VendorNumber FROM purchase_prices
