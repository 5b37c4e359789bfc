"""Jobs that compose the operators, and runnable queries over a data folder."""
