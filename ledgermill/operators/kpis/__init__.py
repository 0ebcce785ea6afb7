"""Business KPIs, overall or by any grouping, and period-over-period comparisons."""
