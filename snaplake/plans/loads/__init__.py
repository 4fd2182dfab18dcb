"""Load the raw roster feed into validated, masked and audited tables."""
