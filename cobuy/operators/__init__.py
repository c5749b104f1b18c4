"""DataFrame-to-DataFrame operators: cleaning, baskets, mining, rules, insights."""
