"""Business questions, chart data, KPIs and logistics reports."""
