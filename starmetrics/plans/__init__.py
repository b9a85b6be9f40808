"""Domain jobs: commerce, labour market and economic indicators."""
