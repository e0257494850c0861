-- The 36 training columns in training order.
SELECT RetailPrc, Item, Qty, OnAd, FrontPg, Display, onD5X, onBXG, onMega, onMB, onDC, onFFD, Store, Cat, Date,
       cluster_id, lag_3, lag_7, lag_14, lag_28,
       rmean_3_3, rmean_7_3, rmean_14_3, rmean_28_3, rmean_3_7, rmean_7_7, rmean_14_7, rmean_28_7,
       rmean_3_14, rmean_7_14, rmean_14_14, rmean_28_14, rmean_3_28, rmean_7_28, rmean_14_28, rmean_28_28
FROM modelling_rows
