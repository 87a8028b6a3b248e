"""Order history reports: demand, service levels, basket analysis, repeated orders and exports."""
