"""DataFrame-to-DataFrame operators: cleaning, reports, geo lookup and monitors."""
