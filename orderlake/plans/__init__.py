"""End-to-end jobs: API extraction and the loads that keep the warehouse up to date.

Each load updates the order-line table in a single atomic commit as its final step, so an interrupted load
can safely be rerun.
"""
