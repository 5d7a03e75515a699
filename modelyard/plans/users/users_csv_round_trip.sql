-- An export loses nothing, so reading it back gives the table.
SELECT * FROM promo_users
