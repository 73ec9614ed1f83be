SELECT * FROM genders
