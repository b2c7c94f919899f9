"""DataFrame-to-DataFrame operators: cleaning, marts, reports, features and checks."""
