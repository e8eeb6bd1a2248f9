"""Reports on users, funnels, pages, sales and the catalog."""
