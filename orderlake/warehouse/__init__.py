"""The warehouse's order-line table: schema, order and line views, and maintenance."""
