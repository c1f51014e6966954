"""Panels, time series and summaries of the analysis trades, used as inputs to market studies."""
