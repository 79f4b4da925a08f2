"""Models trained on historical marketplace data.

Predictive jobs are backtests: they train on data available before a cutoff date and return
predictions for the period after it alongside the actual outcomes.
"""
