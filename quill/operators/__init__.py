"""DataFrame operators: current rows, tokens, term features, neighbours, models."""
