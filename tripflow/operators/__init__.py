"""DataFrame operators: cleaning, time matching, ordered neighbours, zones."""
