"""Jobs that analyze shopper behavior: sessions, carts, products, pages and accounts."""
