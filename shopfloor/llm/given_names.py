"""Given names that are usual in English, German, French, Spanish and Russian texts.

Names that are mostly other words, such as Will, May or August, are left out: they would be
taken for persons at the start of sentences.
"""

LATIN_WOMEN = """
    Ada Adela Adele Adriana Agatha Agnes Agnieszka Aicha Aisha Alba Alejandra Alessandra Alexandra Alexia Alice
    Alicia Alina Aline Alison Allison Alma Amalia Amanda Amelia Amélie Amina Amy Ana Anabel Anastasia Andrea
    Angela Angelika Angélique Angelina Anita Anja Anke Ann Anna Annabelle Anne Anneliese Annette Annika Antje
    Antonia Araceli Ariane Ariana Ashley Astrid Aurelia Aurélie Aurora Ava Ayşe Barbara Bärbel Beate Beatrice
    Beatriz Begoña Belén Berta Bertha Bernadette Beth Bettina Betty Bianca Birgit Blanca Brenda Bridget Brigitte
    Britta Brittany Camila Camilla Camille Candice Carina Carla Carlotta Carmen Carol Carole Carolina Caroline
    Carolyn Catalina Catherine Cathy Cecilia Cécile Céline Chantal Charlotte Cheryl Chiara Chloe Chloé Christa
    Christiane Christina Christine Cindy Claire Clara Clarissa Claudia Claudine Clémence Colette Concepción
    Connie Constance Consuelo Cora Corinna Corinne Cornelia Courtney Cristina Cynthia Dagmar Dana Daniela
    Danielle Daphne Deborah Debra Delphine Denise Diana Diane Dolores Dominique Donna Doris Dorothea Dorothy
    Edith Eileen Elena Eleanor Elfriede Eliane Elisa Elisabeth Élise Élodie Elizabeth Elke Ella Ellen Elsa
    Elvira Émilie Emilia Emily Emma Encarnación Erika Erica Erin Esmeralda Esperanza Estelle Esther Eugenia Eva
    Evelyn Fabienne Fatima Fátima Felicia Fernanda Fiona Flora Florence Frances Francesca Francisca Françoise
    Franziska Frida Frieda Gabriela Gabriele Gabrielle Geneviève Georgia Gertrud Gerda Gina Gisela Giulia Gladys
    Gloria Greta Gretchen Guadalupe Gudrun Gwendolyn Hanna Hannah Hannelore Harriet Heather Hedwig Heidi Heike
    Helen Helena Helene Hélène Helga Henriette Hilary Hilda Hildegard Ida Ilse Imke Ines Inés Inge Ingeborg
    Ingrid Inmaculada Irene Irina Iris Irma Isabel Isabella Isabelle Isobel Jacqueline Jana Jane Janet Janice
    Janine Jasmin Jasmine Jean Jeanette Jeanne Jenna Jennifer Jenny Jessica Jill Joan Joanna Joanne Jocelyne
    Johanna Josefa Josefina Josephine Joséphine Joyce Juana Judith Judy Julia Juliana Julie Juliet Juliette
    Jutta Karen Karin Karina Karla Karolina Katarina Kate Katharina Katherine Kathleen Kathrin Kathryn Kathy
    Katie Katja Katrin Kelly Kerstin Kimberly Kirsten Klara Kristen Kristin Kristina Lara Larissa Latifa Laura
    Lauren Laurence Lea Léa Leah Leila Lena Leona Leonie Leonor Leslie Leticia Lidia Lieselotte Lina Linda
    Lindsay Lisa Liselotte Lola Lorena Lorraine Louise Lourdes Luana Lucia Lucía Lucie Lucille Lucy Luisa Luise
    Lydia Lydie Madeleine Madison Magali Magdalena Maite Manon Manuela Marcela Margaret Margarita Margarete
    Margarethe Margaux Margot Marguerite Maria María Mariana Marianne Maribel Marie Marina Marion Marisa Marisol
    Marlene Marta Martha Martina Martine Mary Mathilde Maureen Megan Melanie Mélanie Melissa Meryem Mia Michaela
    Michelle Michèle Mildred Mireille Miriam Moira Molly Monica Mónica Monika Monique Montserrat Muriel Myriam
    Nadia Nadine Nadja Nancy Naomi Natalia Natalie Nathalie Nelly Nerea Nicole Nicola Nina Noelia Noémie Nora
    Norma Nuria Océane Odette Odile Olga Olivia Ottilie Paloma Pamela Patricia Paula Paulina Pauline Penelope
    Petra Phyllis Pilar Priya Priscilla Rachel Ramona Raquel Rebecca Regina Regine Régine Renate Renée Rita
    Roberta Rocío Romy Rosa Rosalie Rosario Rosemarie Rosemary Roswitha Ruth Sabine Sabrina Samantha Sandra
    Sandrine Sara Sarah Saskia Selma Severine Séverine Shannon Sharon Sheila Shirley Sibylle Sigrid Silke Silvia
    Simone Sofia Sofía Soledad Solange Sonia Sonja Sophia Sophie Stacy Stefanie Stella Stephanie Stéphanie Susan
    Susana Susanna Susanne Suzanne Svenja Sylvia Sylvie Tamara Tania Tanja Tara Tatiana Teresa Thérèse Theresa
    Tiffany Tina Tracy Trudy Ulrike Ursula Uta Ute Valentina Valeria Valerie Valérie Vanessa Vera Verena
    Veronica Verónica Veronika Véronique Victoria Viktoria Violeta Virginia Virginie Viviane Vivian Waltraud
    Wendy Wilhelmine Xenia Ximena Yasmin Yolanda Yolande Yvette Yvonne Zara Zoe Zoé
""".split()
LATIN_MEN = """
    Aaron Abdul Abdullah Abel Abraham Achim Adam Adolfo Adrian Adrián Adrien Ahmad Ahmed Alain Alan Albert
    Alberto Albrecht Aldo Alec Alejandro Alessandro Alex Alexander Alexandre Alexis Alfonso Alfred Alfredo Ali
    Alistair Allan Allen Alois Alonso Álvaro Amir Anders Andre André Andreas Andrés Andrew Andy Ángel Anthony
    Antoine Anton Antonio Armand Armando Armin Arnaud Arnold Arthur Arturo Auguste Augustin Aurélien Axel
    Baptiste Barry Bastian Bastien Ben Benedict Benedikt Benito Benjamin Benjamín Benoît Bernard Bernardo Bernd
    Bernhard Bertrand Björn Boris Brandon Brendan Brian Bruce Bruno Bryan Burkhard Byron Calvin Cameron Carl
    Carlos Carsten Cédric César Charles Chris Christian Christoph Christophe Christopher Claude Claus Clemens
    Clément Clifford Colin Connor Conrad Craig Cristian Cristóbal Curtis Cyril Cyrille Damien Damian Dan Daniel
    Darren Darryl David Dean Denis Dennis Derek Detlef Didier Diego Dieter Dietmar Dietrich Dimitri Dirk Domingo
    Dominic Dominik Donald Douglas Duncan Dylan Eberhard Eckhard Edgar Edmund Édouard Eduardo Edward Edwin Egon
    Elias Elliot Emanuel Emil Émile Emilio Emmanuel Enrico Enrique Eric Éric Erich Erik Ernest Ernesto Ernst
    Erwin Esteban Étienne Eugene Eugène Eugenio Evan Ewald Fabian Fabián Fabien Fabio Fabrice Federico Felipe
    Felix Félix Ferdinand Fernand Fernando Filip Florian Francesco Francis Francisco Franck François Frank Franz
    Fred Frédéric Frederick Friedrich Fritz Gabriel Gareth Gary Gaspard Gaston Gavin Geoffrey Georg George
    Georges Gérald Gerald Gérard Gerardo Gerd Gerhard Gert Gilbert Gilles Giovanni Giuseppe Glenn Gonzalo Gordon
    Graham Gregor Gregory Grégoire Grégory Guido Guillaume Guillermo Gunnar Günter Günther Gustav Gustave
    Gustavo Hans Harald Harold Harry Hartmut Harvey Hassan Hector Héctor Heiko Heiner Heinrich Heinz Helmut
    Hendrik Henning Henri Henry Herbert Heribert Hermann Hervé Holger Horst Howard Hubert Hugh Hugo Humberto Ian
    Ibrahim Ignacio Igor Ingo Isaac Ismael Ivan Iván Jack Jacob Jacques Jaime Jakob James Jamie Jan Jannik Jared
    Jason Javier Jeff Jeffrey Jens Jeremy Jérémy Jérôme Jerome Jerry Jesse Jesús Jim Jimmy Joachim Joaquín
    Jochen Joe Joel Joël Johann Johannes John Johnny Jon Jonas Jonathan Jordi Jörg Jorge José Josef Joseph
    Joshua Josué Juan Jules Julian Julián Julien Julio Jürgen Justin Kai Karim Karl Karsten Keith Ken Kenneth
    Kevin Klaus Konrad Konstantin Kurt Kyle Lars Larry Laurent Lawrence León Leo Leon Léon Leonard Leonardo
    Leonhard Leopold Lewis Liam Lionel Loïc Lorenz Lorenzo Lothar Louis Luc Luca Lucas Lucien Ludovic Ludwig
    Luis Lukas Luke Lutz Malcolm Malte Manfred Manuel Marc Marcel Marcelo Marco Marcos Marcus Mariano Mario
    Marius Markus Marlon Martin Martín Marvin Mateo Mathias Mathieu Mathis Matteo Matthew Matthias Matthieu
    Maurice Mauricio Max Maxime Maximilian Mehmet Melvin Michael Michel Miguel Mike Miles Mirko Mitchell Mohamed
    Mohammed Moritz Muhammad Murray Mustafa Nathan Nathaniel Neil Nelson Nicholas Nick Nicolas Nicolás Niels
    Nigel Niklas Nikolaus Nils Noah Noël Norbert Norman Octavio Olaf Oliver Olivier Omar Oscar Óscar Oskar
    Oswald Otto Owen Pablo Pascal Pascual Patrice Patrick Paul Pedro Pete Peter Philip Philipp Philippe Phillip
    Pierre Rafael Rainer Ralf Ralph Ramón Randy Raphael Raphaël Raúl Raymond Reiner Reinhard Reinhold Rémi Rémy
    René Ricardo Richard Rick Robert Roberto Robin Rodolfo Rodney Rodrigo Roger Roland Rolf Romain Roman Ronald
    Ronny Rory Ross Roy Rubén Rüdiger Rudolf Rupert Russell Ryan Salvador Sam Samuel Santiago Scott Sean
    Sébastien Sebastian Sebastián Serge Sergio Seth Siegfried Sigmund Simon Simón Stanley Stefan Stefano Stephan
    Stéphane Stephen Steve Steven Stewart Stuart Sven Sylvain Tariq Ted Teodoro Terence Terry Theo Théo Theodor
    Theodore Thibault Thierry Thilo Thomas Thorsten Tim Timothy Tobias Todd Tom Tomás Tommy Tony Torsten Travis
    Trevor Tristan Tyler Udo Ulf Ulrich Uwe Valentin Valentín Vicente Victor Víctor Viktor Vincent Vladimir
    Volker Waldemar Walter Warren Wayne Werner Wesley Wilfried Wilhelm William Willy Winfried Wolfgang Wolfram
    Xavier Yann Yannick Yusuf Yves Zachary
""".split()
CYRILLIC_WOMEN = """
    Алевтина Александра Алина Алиса Алла Анастасия Ангелина Анжела Анна Антонина Валентина Валерия Варвара
    Василиса Вера Вероника Виктория Галина Дарья Диана Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна
    Ирина Карина Кира Клавдия Кристина Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария Надежда Наталия
    Наталья Нина Оксана Олеся Ольга Полина Раиса Регина Римма Светлана София Софья Тамара Татьяна Ульяна Юлия
    Яна
""".split()
CYRILLIC_MEN = """
    Александр Алексей Анатолий Андрей Антон Аркадий Артём Артур Борис Вадим Валентин Валерий Василий Виктор
    Виталий Владимир Владислав Вячеслав Геннадий Георгий Глеб Григорий Данил Даниил Денис Дмитрий Евгений Егор
    Иван Игорь Илья Кирилл Константин Лев Леонид Максим Марат Матвей Михаил Никита Николай Олег Павел Пётр Роман
    Руслан Семён Сергей Станислав Степан Тимофей Тимур Фёдор Филипп Эдуард Юрий Ярослав
""".split()
