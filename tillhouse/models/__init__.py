"""Models trained on warehouse data: churn, uplift, segmentation, recommendations and forecasts.

All training is distributed. Only coefficients and a fixed number of summary rows are collected to the driver.
"""
