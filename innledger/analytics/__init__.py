"""Room, revenue, payment and guest analytics beyond the ten standard reports."""
