"""Jobs that fit models on the warehouse tables: ratings, forecasts, segments and score weights."""
