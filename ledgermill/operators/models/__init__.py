"""Predictive models for payments and wallets.

Each predictive job is a backtest: it trains on data before a cutoff date and predicts the period after it, returning
actuals alongside the predictions where available. Using today as the cutoff produces a regular forecast.
"""
