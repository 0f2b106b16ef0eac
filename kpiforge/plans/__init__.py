"""Query plans: composed jobs over the raw feeds, one function per published query."""
