"""Query plans: the salary query and its variants, loaders, profile queries."""
