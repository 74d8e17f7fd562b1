"""End-to-end jobs: the warehouse load, the delivery report, the revenue
forecast, the late-delivery classifier and the weekly re-export merge."""
