"""Product metrics: audience, engagement, retention, sessions and funnels."""
