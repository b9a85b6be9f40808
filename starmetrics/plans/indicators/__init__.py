"""Economic indicators: merged series, the indicator star, windows, KPIs."""
