"""Statistical models of fares and prices, fitted with Spark aggregations or Spark ML."""
