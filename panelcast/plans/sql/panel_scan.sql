-- Raw panel at its stored types, NaN in target, actuals and price read as null.
SELECT SKU, Item, Store, Cat, Date,
       CASE WHEN isnan(Qty) THEN NULL ELSE Qty END AS Qty,
       CASE WHEN isnan(actuals) THEN NULL ELSE actuals END AS actuals,
       cluster_id,
       CASE WHEN isnan(RetailPrc) THEN NULL ELSE RetailPrc END AS RetailPrc,
       OnAd, FrontPg, Display, onD5X, onBXG, onMega, onMB, onDC, onFFD
FROM demand_panel
