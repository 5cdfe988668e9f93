"""The ten standard reports: five on the operational tables and five on the warehouse.

The reports intentionally differ in which bookings count as revenue; each documents its filter.
"""
