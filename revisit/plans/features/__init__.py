"""Loading, cleaning, sampling and scaling of feature rows."""
