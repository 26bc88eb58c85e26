"""Single source of truth for the business rules defining orders, deliveries, fees and credits."""
