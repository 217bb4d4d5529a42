"""Business reports on sales, payments, fulfilment and customers."""
