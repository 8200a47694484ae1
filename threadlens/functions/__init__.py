"""Column builders: text cleaning, tokens, sentiment, ids and time parts."""
