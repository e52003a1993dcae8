"""Death forecasting: case-to-death lag analysis, a backtest of the published projection, and a fitted model."""
