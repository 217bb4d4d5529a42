"""Transform landed responses into orders, lines, payments, shipments and the order-line table.

Every job reduces its responses to one row per order before joining, so an order that was fetched
millions of times never skews a join.
"""
