"""Marketing efficiency: cost, user acquisition and payback by channel."""
