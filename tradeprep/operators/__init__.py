"""DataFrame operators that stay exact and balanced under skew, such as one group with a third of all rows."""
