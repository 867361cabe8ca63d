"""DataFrame operators shared by the jobs. All are designed to tolerate key skew."""
