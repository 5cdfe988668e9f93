-- The location dimension without its keys.
SELECT city_code, city_name, country_code, country_name
FROM cities JOIN countries USING (country_code)
