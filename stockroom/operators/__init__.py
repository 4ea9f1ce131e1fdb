"""DataFrame-to-DataFrame operators over decoded events, folds and tables."""
