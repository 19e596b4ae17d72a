"""Call centre analytics: agent efficiency and the distributions of wait and talk times."""
