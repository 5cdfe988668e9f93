-- The hotels whose category, city and country exist.
SELECT hotel_code, hotel_name, category_code, category_name, stars, city_code, country_code,
       country_name
FROM hotels
JOIN hotel_categories USING (category_code)
JOIN cities USING (city_code)
JOIN countries USING (country_code)
