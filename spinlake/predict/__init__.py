"""Audience models: churn prediction, hourly demand forecasting and listener segmentation."""
