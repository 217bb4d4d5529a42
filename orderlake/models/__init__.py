"""Models trained on stored orders: payment risk, delivery time and market basket analysis."""
