"""Daily sales forecasts with one model per vendor, fitted for any number of vendors in one job.

The model follows Taylor and Letham, "Forecasting at Scale" (2018): a piecewise-linear trend with
yearly, weekly and holiday effects. Spark prepares the series, builds the features and evaluates the
models. Only the per-vendor coefficient optimization runs in NumPy, on one row per day.
"""
