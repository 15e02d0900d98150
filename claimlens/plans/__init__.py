"""The claims and geography reports, each a function of (spark, source)."""
