"""Root-cause analyses of missed delivery promises: stock, rider activity and individual breaches."""
