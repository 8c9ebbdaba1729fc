SELECT * FROM routes_full
