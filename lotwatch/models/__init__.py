"""Models trained on inspection history for inspection planning and data cleaning."""
