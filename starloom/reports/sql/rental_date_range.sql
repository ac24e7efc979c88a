SELECT min(rental_date) AS earliest_rental, max(rental_date) AS latest_rental FROM rental
