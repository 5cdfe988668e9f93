"""Models trained on bookings: cancellation risk, nightly rates, demand and guest segments."""
