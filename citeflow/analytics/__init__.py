"""Analytics over the staged history and the current citations: audits, trends, searches and networks."""
