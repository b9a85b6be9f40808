"""Labour market: movement cleaning, flows, pay statistics, seasonality, ranks."""
