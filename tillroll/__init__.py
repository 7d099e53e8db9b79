"""tillroll: a Spark-native retail sales warehouse.

Cleans raw till extract lines, models them as customers, products, orders and
order items, loads new rows into the warehouse insert-only, checks keys and
business rules, and reports on revenue, order value, products and customers.
"""

__version__ = "0.1.0"
