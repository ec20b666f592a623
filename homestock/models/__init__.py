"""Statistical models for the market series: advanced imputation, price indexes, forecasts and uncertainty estimates."""
